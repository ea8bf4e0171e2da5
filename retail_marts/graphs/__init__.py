"""Graph computations on edge tables: connected components, absorbing Markov chains and co-occurrence."""
