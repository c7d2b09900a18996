"""Column expressions shared by the jobs: decoding log records, reading event
members with exact JSON types, routing request paths and writing event JSON."""
