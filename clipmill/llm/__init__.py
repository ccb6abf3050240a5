"""Text preprocessing operators for language model training.

Nothing else in the library depends on this package, so it can be left out of an installation.
"""
