"""Reading and writing: CSV round trips, versioned snapshots, JDBC, and a paged feed endpoint."""
