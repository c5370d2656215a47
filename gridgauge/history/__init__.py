"""Reports, analysis and maintenance for the archived metric history."""
