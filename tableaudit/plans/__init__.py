"""Jobs over named tables in a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` reading
``<data_dir>/<table>.parquet``:

* ``quality``  -- profiles and verifications of registrations, movies, reviews;
* ``profiles`` -- flattening and expanding nested profiles, person names;
* ``basics``   -- projections, filters, sorts, SQL views, key-value records;
* ``storage``  -- Parquet, Avro and JSON round trips;
* ``ledger``   -- the incremental file audit and its Parquet ledger;
* ``landing``  -- reports over the file listing, landed rows and the ledger;
* ``deliveries`` -- files sent twice, keys without a match;
* ``loading``  -- loading with quarantine, change feed, column profile, child tables;
* ``suites``   -- each batch by the check suite of its location;
* ``running``  -- a profile of everything landed so far;
* ``reaudit``  -- batches audited again when one of their files is written anew;
* ``drift``    -- how far a batch's values lie from earlier ones;
* ``identity`` -- accounts of one person, columns that identify a film.

``file_audit`` audits folders and many batches at once; it takes paths, not tables.

Reference SQL stating what a job returns sits beside it as a constant.
"""
