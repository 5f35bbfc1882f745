"""Reading record tables and API pages, landing pages, and CSV exchange files."""
