"""Business logic, implemented as DataFrame transformations that do not modify any table."""
