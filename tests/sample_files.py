"""Small sample CSV inputs.

The eight valid minute readings come from FIXTURES.md §1. Everything else, including the
malformed lines, is synthetic test data.
"""

# The last two readings are intentionally invalid.
MINUTE_READINGS_CSV = """\
Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;\
Sub_metering_1;Sub_metering_2;Sub_metering_3
1/1/2007;02:00:00;1.0;0.1;230;4.4;0;0;17
1/1/2007;02:01:00;1.0;0.1;231;4.4;0;0;17
1/1/2007;08:00:00;3.0;0.2;232;13.0;18;1;17
1/1/2007;08:01:00;3.0;0.2;233;13.0;18;1;17
07/01/2007;10:00:00;2.0;0.15;229;9.0;10;5;17
07/01/2007;10:01:00;2.0;0.15;228;9.0;10;5;17
20/1/2007;06:00:00;1.0;0.1;215;4.4;0;0;17
15/7/2007;14:00:00;1.5;0.05;235;6.5;5;2;10
15/7/2007;14:01:00;?;?;?;?;?;?;
31/9/2007;14:02:00;1.5;0.05;235;6.5;5;2;10
"""

METADATA_CSV = """\
occupants,site_id,building_id,primaryspaceusage,sub_primaryspaceusage,sqft,sqm,lat,lng,timezone,\
industry,yearbuilt,numberoffloors,electricity,gas,hotwater,chilledwater,steam,water,solar
12,North,A,"Office, small",,100,9.3,,,,,1989.0,,Yes,,,,,Yes,
,North,B.1,Education,,300,27.9,,,,,c. 1920,2,Yes,No,,,,,
"""
ELECTRICITY_CSV = """\
timestamp,A,B.1,Unlisted
2016-01-01 08:00:00,10,30,
2016-01-02 08:00:00,10,30,-1

not a time,5,n/a
"""
GAS_CSV = b"timestamp,Unlisted\r\n2016-01-01 00:00:00,0\r\n"


def write_export(export_dir):
    (export_dir / "2016").mkdir(parents=True)
    (export_dir / "metadata.csv").write_text(METADATA_CSV)
    (export_dir / "electricity_cleaned.csv").write_text(ELECTRICITY_CSV)
    (export_dir / "electricity.csv").write_text(ELECTRICITY_CSV)
    (export_dir / "2016/gas_cleaned.csv").write_bytes(GAS_CSV)
    return str(export_dir)
