"""Job entry points: each is a function of ``(spark, data_dir)`` that returns a DataFrame.

* ``sessions``   attribution, revenue, funnel and activity queries and their building blocks
* ``journeys``   clean sessions, revenue attribution, retention and reconciliation
* ``summaries``  checked publication of the monthly-active-users and channel summaries
* ``prices``     typed price history, keep-latest selection, upserts and table operations
* ``streams``    the file-stream upsert and full refresh
* ``files``      landed CSV files: records, validation report, literal split, full refresh
* ``surveys``    survey-score key check and conversions

``python -m sessionmart --list`` prints them all.
"""
