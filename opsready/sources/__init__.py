"""Sources and sinks: declared-schema reads of the raw extracts, staging with
quarantine, current-version selection and merge, and CSV export."""
