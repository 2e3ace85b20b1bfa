"""A restaurant chain's orders: staging, the order and customer marts, and monthly reports."""
