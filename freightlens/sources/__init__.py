"""Loading exported tables with their declared schemas."""
