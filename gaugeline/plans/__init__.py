"""Query plan building blocks shared by the operators, mainly ordered processing that stays parallel under key skew."""
