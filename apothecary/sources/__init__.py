"""Table schemas, loading, conforming, scanning and saving."""
