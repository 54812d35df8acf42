"""Query plan helpers shared by the operators, designed to tolerate skew where one key has a third of the rows."""
