"""Multi-stage jobs whose stage outputs are durable tables, so they can resume."""
