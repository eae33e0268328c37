"""Model training and scoring.

Every ``fit_*`` function returns a ``base.FitResult``. Its model is an MLlib ``PipelineModel``, which
can be saved, loaded and applied to a batch or streaming DataFrame with ``base.predict``.
"""
