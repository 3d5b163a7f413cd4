"""Load farm survey CSV files into raw tables and star-schema fact tables, with audits."""
