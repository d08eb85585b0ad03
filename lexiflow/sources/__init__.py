"""Reading and writing the classifier's data: topic tables, topic folders, text and lexicon files."""
