"""Text-corpus operators for preparing language-model training data.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them to the tables of a data folder.
"""
