"""Output sinks: stored tables, quarantine tables, and published HTML and XML documents."""
