"""Named jobs over a folder of report tables, each returning a DataFrame."""
