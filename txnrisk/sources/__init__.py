"""Table readers, file formats, message topics and versioned runs."""
