"""Sources: stored tables, landed archives, their members and CSV scans."""
