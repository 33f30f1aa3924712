"""Secret detection using regular expressions, with a trigram index as a prefilter."""
