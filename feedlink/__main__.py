from feedlink.cli import main

main()
