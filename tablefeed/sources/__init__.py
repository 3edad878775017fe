"""Readers: table folders, SQL statements, JDBC, file folders and streams."""
