"""Plans: dataflows declared in JSON, audit jobs and reports."""
