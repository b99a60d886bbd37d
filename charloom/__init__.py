"""charloom: Spark jobs that prepare text corpora for character-level language
models and score and sample such models over whole tables.

Subpackages
-----------
sources    readers and writers: shard folders, the document change feed,
           vocabulary files, saved checkpoints, exported batches and models
functions  column expressions and the vectorised per-batch kernels that run
           inside Arrow tasks (UTF-8 to code points, encoding, window tiling)
operators  DataFrame -> DataFrame building blocks: splits, samples, ranks,
           vocabularies, windows, chunks, count models, transformer scoring
plans      whole jobs over a folder of tables, one function per job
streaming  Structured Streaming jobs: shard ingest, change-feed merge, prompt
           serving
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Functions of this package that run inside Arrow tasks are pickled by
    value, so executors need not have the package installed."""
    try:
        from pyspark import cloudpickle

        import charloom

        cloudpickle.register_pickle_by_value(charloom)
    except Exception:  # an older cloudpickle without the hook: install the package on executors
        pass


_ship_by_value()
