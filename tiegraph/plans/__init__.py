"""Named queries and end-to-end jobs, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``: the event feed
``raw_events`` and the dictionaries ``country_codes``, ``sector_codes``,
``actor_memberships``, ``conflict_years``, ``label_rules``, ``actor_exclusions`` and
``actor_labels``.

* ``feed_jobs``   - coding, validation, current deliveries, exports and feed checks;
* ``resolution``  - specific names, memberships on the day, label rules and exclusions;
* ``selection``   - a conflict's events and actors, dedupe, ids and period edges;
* ``panels``      - monthly panels, carried scores, spells and the temporal network;
* ``reports``     - how often actors are unnamed, by month, place, action class and publisher;
* ``jobs``        - the whole network jobs and their presets (``NetworkConfig``);
* ``inputs``      - the folder's tables and the event views most queries start from;
* ``sql_parts``   - shared pieces of the SQL that states what the queries return (for tests).
"""
