"""Column functions: the Avro and JSON codecs and key helpers."""
