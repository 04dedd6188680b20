"""Gold layer: star schema transformations (``members``, ``facts``), plus ``store``, ``load`` and ``audit``."""
