"""Jobs: compositions of operators that read a table folder and return or write results."""
