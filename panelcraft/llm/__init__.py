"""Building blocks of a text-corpus pipeline: language, duplicates, personal data, quality, mixing and packing.

Every operator takes a DataFrame with a document id and a text column and works on whole texts.
Extra input columns are ignored, so they can bear any name. ``queries`` applies the operators to
the tables of a data folder.
"""
