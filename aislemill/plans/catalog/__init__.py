"""Product catalogs, identities and ranges built from the extracted records."""
