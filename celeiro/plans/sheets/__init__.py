"""Clean, translate and derive units from spreadsheets exported from the statistics service."""
