"""Jobs: the operators combined with reads and writes of real tables."""
