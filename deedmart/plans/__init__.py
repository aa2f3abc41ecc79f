"""Jobs that read and write persisted tables: load, build, refresh, validate and maintain."""
