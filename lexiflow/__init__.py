"""lexiflow: word-frequency analytics over text tables and streams on Apache Spark.

Text lines are split into words, each word is looked up in a lexicon to get
its lemma and part of speech, lemma counts are kept exactly, and the most
frequent lemmas of each category are reported, either for a whole corpus or
whenever a control signal arrives on a stream.

Subpackages:

* ``functions`` - column expressions (splitting, blank tests, field cutting, time buckets)
* ``sources``   - table schemas, topic folders, text and lexicon files
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - batch jobs that read tables from a folder and return a DataFrame
* ``streaming`` - Structured Streaming stages and the continuous classifier
"""

__version__ = "0.1.0"
