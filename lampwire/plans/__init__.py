"""Named jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

These compose the operators into the bus's end-to-end questions.  They read
the landed tables of ``folder`` and hold no state of their own; the sink
variants in ``lampwire.sinks`` and ``lampwire.streaming`` write the results.
"""
