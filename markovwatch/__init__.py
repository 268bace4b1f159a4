"""Markov-chain fraud scoring of card transactions on Spark.

Training reduces each legitimate transaction to a three-letter behavioural
state and learns transition matrices per card and per customer segment;
scoring slides a five-state window over new transactions, in batch or as a
stream, and raises alerts when the window looks unlike the card's history.
"""

__version__ = "0.1.0"
