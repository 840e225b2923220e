"""Sources: declared schemas, checked reads of raw extracts, sliced copies."""
