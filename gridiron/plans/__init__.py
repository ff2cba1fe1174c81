"""Report, analytics, quality and correction jobs built from the operators."""
