"""streamlens: text, clickstream and sensor analytics as Spark DataFrame jobs.

The package answers four questions over record topics and text files:

* how often a keyword occurs in each few seconds of a text stream (``operators.keywords``),
* which word best characterises each page of a book, by TF-IDF (``operators.tfidf``),
* how many page views come from each user region per hopping window, with the region the
  user had at the time of the view (``operators.events``),
* what the highest sensor reading is per tumbling window (``operators.sensors``).

Every operator is a function from DataFrame to DataFrame that builds a logical plan; the
same functions serve batch and Structured Streaming wherever Spark allows.  ``plans`` holds
the named batch jobs, ``streaming`` the long-running ones, ``sources`` the record envelope,
text files and result codecs, and ``functions`` the column expressions they share.
"""

__version__ = "0.1.0"
