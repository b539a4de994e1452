"""DataFrame -> DataFrame operators: scoring, message decoding and rejects,
application files, names and contracts, stored history, analytics."""
