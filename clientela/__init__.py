"""Multi-tenant campaign audiences on Spark.

Selects birthday, welcome, reactivation and loyalty audiences for every
tenant in one job, publishes them as versioned target snapshots, and turns
the message change feed into the history that prevents repeat contact.
Start with ``clientela.runner`` (one function per job) or the DataFrame
operators in ``clientela.operators`` and ``clientela.plans``.
"""
