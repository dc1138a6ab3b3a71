"""Report metrics computed from the silver tables and reporting views."""
