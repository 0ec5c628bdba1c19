"""Actuarial studies: reserves, experience, persistency, earned premium, arrears and risk concentration."""
