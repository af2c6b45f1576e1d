SELECT period FROM periods
