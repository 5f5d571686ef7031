"""End-to-end jobs composed from operators: refresh, incremental loads, layouts."""
