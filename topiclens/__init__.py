"""topiclens: keyword and topic analytics over text, built on Spark DataFrames.

The library splits landed text files into words, tags words against a topic
lexicon (in batch or with Structured Streaming), moves messages through queues
(Kafka or a folder of Parquet records), archives keyword hits to Parquet and
derives from them which sources belong to which topics, which hits are false
positives and how well each keyword indicates a topic.

Layout:

* ``functions``  column expressions (text normalisation, JSON messages)
* ``operators``  DataFrame -> DataFrame steps (words, lexicon, analytics, records)
* ``sources``    readers and writers (text files, queues, Parquet archive, reports)
* ``streaming``  streaming jobs (routing, archiving, running counts)
* ``plans``      end-to-end jobs and table-folder entry points
"""

__version__ = "0.1.0"
