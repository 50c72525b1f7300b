"""Jobs that read and publish tables, and the queries built on them."""
