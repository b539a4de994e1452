"""Writers: atomic per-batch file folders, SQL tables over JDBC, console
and contract documents."""
