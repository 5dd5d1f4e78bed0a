"""Features, class balancing, training and evaluation of the follow-up classifier."""
