"""Jobs: each reads the tables it needs from a folder (or a landing folder and a
table store) and returns a DataFrame; several also write output tables."""
