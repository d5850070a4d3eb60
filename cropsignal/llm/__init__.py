"""Operators that prepare crawled text for language-model training."""
