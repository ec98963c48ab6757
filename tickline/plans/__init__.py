"""Named jobs over a folder of tables, each a function of ``(spark, root)``.

* ``responses``  single-asset poll responses
* ``lists``      asset-list responses
* ``spot``       spot-price responses
* ``history``    the tick history table
* ``feed``       the topic log
* ``cli``        command-line entry points for the batch and stream jobs
"""
