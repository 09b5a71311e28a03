"""Read input tables with schema validation and write results atomically."""
