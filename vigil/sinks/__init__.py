"""Writers: versioned keyed tables, message files, CSV and text exports, archives."""
