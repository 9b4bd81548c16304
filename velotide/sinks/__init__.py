"""Writers for datasets and their side files."""
