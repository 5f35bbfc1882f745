"""DataFrame -> DataFrame steps: current rows, bronze and silver tables, gold views,
quality checks, reports and sketches."""
