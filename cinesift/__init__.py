"""cinesift: catalog cleaning, recommendation and activity analytics on Spark.

The package is organised by role:

* ``sources``   -- declared schemas, raw feed readers and table/model sinks;
* ``functions`` -- column-expression helpers (literal parsing, text keys,
  portable hash draws, stop words);
* ``operators`` -- DataFrame -> DataFrame operators (cleaning, catalog,
  analytics, content similarity, factor models, tree models, ranking,
  evaluation, activity state);
* ``plans``     -- named jobs that read raw tables from a data folder and
  compose the operators, plus the offline build;
* ``streaming`` -- Structured Streaming versions of the activity jobs.
"""

__version__ = "0.1.0"
