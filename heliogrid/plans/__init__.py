"""Jobs: each reads the landed tables below a folder and runs one operator chain."""
