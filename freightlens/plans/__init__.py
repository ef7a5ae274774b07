"""Jobs of (session, export folder): build reports and write published tables."""
