"""Read report tables and files, and publish results."""
