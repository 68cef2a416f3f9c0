"""Query plans over clean flight rows, one function per published dataset."""
