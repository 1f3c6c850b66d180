"""Analytics over the school's full history: summaries, trends, record matching and course graphs."""
