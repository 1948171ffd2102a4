"""Reports, KPIs, analyses and alerts as DataFrame plans over the typed tables."""
