"""Jobs over landed topic tables: each takes a session and a folder of tables."""
