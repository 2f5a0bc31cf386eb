"""Column expressions: strict JSON parsing, API URLs and UTC time."""
