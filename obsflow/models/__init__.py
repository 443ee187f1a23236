"""Models trained on the readings, and the search and labelling built on them."""
